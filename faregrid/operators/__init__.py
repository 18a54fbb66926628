"""DataFrame -> DataFrame building blocks of the Bronze, Silver and Gold layers, audits and analytics."""
