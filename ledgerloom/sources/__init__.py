"""Raw extract folders, CSV ingest and export, and the layered warehouse catalog."""
