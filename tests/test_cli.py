"""End-to-end tests of each subcommand's printed or stored output. All records are synthetic."""

import shlex

import pytest

from tallyworks.cli import main
from tallyworks.cli.results import find_reports
from tallyworks.storage.store import Store
from tests.odd_tables import SALES_HEADER, make_log_line
from tests.support import assert_rows, write_file_atomically

FILES = {
    "orders": ["1,7,2.5", "2,7,1", "1,8,0.25"],
    "people": ["userID,name,age,friends", "1,Ann,30,1", "2,Bo,30,2"],
    "ratings": [
        f"{u}\t{m}\t{4 + u * m % 2}\t{m}"
        for u in range(1, 7)
        for m in range(1, 8)
        if u != m
    ],
    "arrivals": ["9\t1\t5\t0"],
    "movies": [f"{movie}|Été {movie}|||{'|1' * 3}{'|0' * 16}" for movie in range(1, 8)],
    "requests": ["1,1", "2,99"],
    "sales": [
        SALES_HEADER,
        *(f"{n},2022,{n % 2},100,3,0,0,{10 + n % 2}" for n in range(30)),
    ],
    "log": [make_log_line(endpoint="/busy", status=500)] * 2 + [make_log_line()],
}
MOVIE_INPUTS = "--ratings {ratings} --movies {movies}"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``{name}`` to paths and returns the store at ``{out}``."""
    paths = {
        name: write_file_atomically(tmp_path / name, "a.txt", FILES[name], "latin-1")
        for name in FILES
    }
    paths |= {name: str(tmp_path / name) for name in ("out", "other")}

    def run_command(command):
        main(shlex.split(command.format(**paths)), spark)
        return Store(spark, paths["out"])

    return run_command


@pytest.mark.parametrize(
    "line, table, rows",
    [
        ("spend-lines --input {orders} --strict", "totals", 2),
        ("spend-records --input {orders}", "totals", 2),
        ("friends --input {people}", "averages", 1),
        ("load sales --input {sales}", "sales", 30),
        (f"similar {MOVIE_INPUTS} --movie 7 --pairs-over 4", "similar", 6),
        (f"similar {MOVIE_INPUTS} --pairs-over 4 --genres-over 3", "similar", 0),
        (f"recommend {MOVIE_INPUTS} --users 1 2 99 --seed 5", "recommendations", 14),
        ("search-model --ratings {ratings}", "search", 6),
        ("predict-prices --input {sales} --seed 2 --test-share 0", "fitted", 30),
        ("backfill --input {log} --dates 2024-02-29", "counts", 6),
        ("monitor --input {log} --drain --window 60", "endpoint_counts", 12),
        ("endpoint-totals --input {log} --drain", "endpoint_totals", 2),
        ("error-alerts --input {log} --drain --min-requests 3", "error_alerts", 3),
        ("host-bursts --input {log} --drain --max-hits 2", "host_bursts", 3),
        ("active-hosts --input {log} --drain", "active_hosts", 3),
        ("running-spend --input {orders} --drain --files-per-batch 1", "totals", 2),
        ("movie-averages --input {ratings} --drain", "movie_averages", 7),
    ],
)
def test_command_populates_output_table(run, line, table, rows):
    assert run(line + " --output {out}").read(table).count() == rows


@pytest.mark.parametrize(
    "command, folder, rows",
    [
        ("archive", "lines", 3),
        ("closed-windows", "set_aside", 3),
        ("visits", "visits", 0),
        ("drop-resends", "kept_lines", 2),
    ],
)
def test_stream_appends_to_output_directory(run, capsys, command, folder, rows):
    run(command + " --input {log} --output {out} --drain")
    run("show {out}/" + folder)
    assert capsys.readouterr().out.startswith(f"{rows} rows")


def test_monitor_supports_console_sink(run, tmp_path):
    run("monitor --input {log} --output {out} --drain --console --wall-clock")
    assert (tmp_path / "out" / "_checkpoints" / "counts" / "commits" / "0").exists()


def test_table_is_initialized_merged_and_exported(run, tmp_path):
    run("start totals --input {orders} --output {out}")
    run("merge totals --input {orders} --output {out}")
    with pytest.raises(SystemExit, match="loaded_files, quarantine, totals"):
        run("show {out}")
    run(
        "show {out} --table totals --order-by total_cents --export {other} --format csv"
    )
    (csv_file,) = (tmp_path / "other").glob("*.csv")
    assert csv_file.read_text().split() == [
        "cust_id,order_count,total_cents",
        "2,2,200",
        "1,4,550",
    ]


def test_unused_lists_directories_of_overwritten_table(run, capsys):
    old_dirs = run("friends --input {people} --output {out}").folders("averages")
    run("friends --input {people} --output {out}")
    capsys.readouterr()
    run("unused {out}")
    assert capsys.readouterr().out.splitlines() == old_dirs


def test_downstream_commands_reuse_trained_model(run, tmp_path):
    run("train-model --ratings {ratings} --model {other} --rank 2 --iterations 2")
    run("fold-in --input {arrivals} --model {other}")
    run("recommend-unseen --model {other}")
    run("audiences --model {other}")
    store = run(
        "answer --model {other} --requests {requests} --movies {movies} --output {out}"
    )
    model_store = Store(store.spark, tmp_path / "other")
    assert (
        model_store.read("recommendations").count()
        == model_store.read("audiences").count()
        == 12
    )
    assert_rows(
        store.read("answers").groupBy("basis").count(), [("model", 7), ("popular", 7)]
    )
    run("recommend-unseen --model {other} --min-ratings 6")
    recommendations_df = Store(store.spark, model_store.root).read("recommendations")
    assert_rows(recommendations_df.select("user_id", "movie_id"), [(9, 7)])
    run(
        "serve --input {requests} --ratings {arrivals} --movies {movies} --model {other}"
        " --output {out}/live --drain"
    )
    assert store.spark.read.parquet(f"{store.root}/live/answers").count() == 14


def test_saved_tree_scores_streaming_sales(run):
    run("train-tree --input {sales} --model {other}")
    store = run("price-sales --input {sales} --model {other} --output {out} --drain")
    predictions_df = store.spark.read.parquet(f"{store.root}/predictions")
    assert predictions_df.filter("label = prediction").count() == 30


def test_tables_and_reports_are_printed(run, capsys, odd_dir):
    run("show {people}")
    run("pair-table --ratings {ratings} --movies {movies} --output {out}")
    run("pairs-of {out} --movie 3")
    run(f"report ratings_quality_report --data {odd_dir}")
    stdout = capsys.readouterr().out
    for text in ("2 rows", "userID: integer", "similar_id", "repeated_key"):
        assert text in stdout
    assert {"similar_movies", "host_sessions_stream"} <= set(find_reports())
