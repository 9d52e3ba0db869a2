"""Structured Streaming jobs: leaderboards over running totals, replay-safe
counters, per-batch word counts, relays, formula audits and point
assignment. Every job keeps its position and state in a checkpoint and
resumes from it after a stop."""
