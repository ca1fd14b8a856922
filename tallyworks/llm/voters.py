"""Heuristic labelling functions (voters) that either flag a text as toxic or abstain."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.terms import match_known_terms

# Abusive English terms by category, as whole words or stems of four to six letters.
LEXICONS = {
    "stupidity": "idiot* moron morons moronic imbeci* stupid dumb dumbass cretin* halfwit dimwit",
    "contempt": "loser losers pathetic worthless useless clown clowns freak creep lowlife",
    "disgust": "scum scumbag trash garbage filth filthy disgusting vile repulsive revolting",
    "profanity": "fuck* shit shitty bullshit bitch* assho* bastard bastards cunt* wanker",
    "dehumanising": "vermin subhuman degenerate degenerates savages parasites cockroaches",
    "violence": "kill murder strangle stab lynch slaughter exterminate behead",
    "hatred": "hate despise loathe detest",
}
# RE2 patterns for abusive phrases and writing styles.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re) (?:such an?|a complete|a total|nothing but)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:i(?: will|'ll) (?:kill|hurt|find|end) you|kill yourself|go die)\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!",
}


@dataclass(frozen=True)
class Voters:
    """Named lexicons and regex patterns. Each is a voter that fires on any match in a text."""

    lexicons: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            name: terms.split() for name, terms in LEXICONS.items()
        }
    )
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        """The names of all voters, in bitmask order."""
        return [*self.lexicons, *self.patterns]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask of the voters that fire for each text."""
        term_masks: dict[str, int] = {}
        for bit, terms in enumerate(self.lexicons.values()):
            term_masks |= {term: term_masks.get(term, 0) | 1 << bit for term in terms}
        row_ids, terms = match_known_terms(
            texts, pa.array(list(term_masks), pa.string())
        )
        votes = np.zeros(len(texts), dtype=np.int64)
        np.bitwise_or.at(
            votes, row_ids, np.fromiter(term_masks.values(), np.int64)[terms]
        )
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[pc.indices_nonzero(pc.match_substring_regex(texts, pattern))] |= (
                1 << bit
            )
        return votes
