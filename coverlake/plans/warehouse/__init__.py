"""ETL from the patient, provider and claim extracts into the normalized warehouse."""
