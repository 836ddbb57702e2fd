"""Streaming jobs that incrementally update tables as files arrive.

Each job processes the files added since its last run, updates its tables in `output_dir` and
returns. Rerunning it with the same folder, on a schedule or after a failure, resumes from its
checkpoint. Late rows are never dropped, so the jobs use no watermarks.
"""
