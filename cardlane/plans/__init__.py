"""End-to-end jobs. Each takes a session and the folder holding the source tables and returns
its result as a DataFrame; jobs that maintain tables write them under the working folder."""
