"""Storage for job output. This package never deletes or overwrites a file."""
