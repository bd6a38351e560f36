"""Raw input ingestion and incremental table updates."""
