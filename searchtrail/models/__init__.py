"""Models trained on the logs. Persisted models are read back from storage for inference, as in a downstream job."""
