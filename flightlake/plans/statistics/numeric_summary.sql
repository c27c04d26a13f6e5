SELECT * FROM $numeric_summary
