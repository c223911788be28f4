"""Data lake file ingestion: cataloging, fingerprints, CSV content and extracted JSON."""
