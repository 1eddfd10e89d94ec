"""Batch jobs and reports, by subject.

In each subpackage, `queries` has the entry points that take a session and a folder of tables,
`sql` states the same results in DuckDB SQL for the tests, and the other modules do the work on DataFrames.
"""
