"""Jobs: each function takes a session and a data folder and returns the
job's result as a DataFrame over the whole input tables."""
