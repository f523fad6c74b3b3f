"""Column expressions shared by the jobs: tiers, referrer rules, activity bits, IPv4 numbers, buckets."""
