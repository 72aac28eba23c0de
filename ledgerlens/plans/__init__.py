"""Whole jobs.  Each function takes a session and the folder holding the input tables and
returns the job's result as a DataFrame; jobs that write tables write them under the
session's checkpoint folder and return what they wrote, read back."""
