"""MLlib models trained on Silver tables: predictions, segments, recommendations and topics."""
