"""Query plans and jobs: each public function takes a Spark session and a data folder and
returns a DataFrame (or runs a job that writes one)."""
