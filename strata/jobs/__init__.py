"""Ready-to-run jobs: each takes a session and the folder of landed tables, plus parameters
with defaults, and returns the job's result as a DataFrame.  Jobs that write tables write them
under the session's shared checkpoint folder unless given an output folder."""
