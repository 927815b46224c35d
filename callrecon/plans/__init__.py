"""The reconciliation pipelines, as lazy DataFrame plans over the sources."""
