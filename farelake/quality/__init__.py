"""Data quality checks covering both the records that cleaning rejects and those it accepts."""
