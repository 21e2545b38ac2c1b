"""Column functions shared by the jobs: payload fields, time buckets, arithmetic."""
