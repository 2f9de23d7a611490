"""Structured Streaming jobs: promotion of staging as files land, statistics responses into
history, catalogue landing, and the fetch-outcome monitor. Every job runs with a checkpoint and
``availableNow`` triggers, and keeps the target table as its only deduplication state."""
