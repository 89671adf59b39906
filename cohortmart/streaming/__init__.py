"""Incremental and streaming loads: the session fact kept current as records
arrive, daily activity, first relief per member and survey ingestion."""
