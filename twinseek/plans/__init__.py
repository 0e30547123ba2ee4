"""Jobs: the campaign stages, reports, backfills and deliveries users run."""
