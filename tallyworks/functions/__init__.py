"""Native column expressions. They run entirely in the JVM and never trigger a Spark job."""
