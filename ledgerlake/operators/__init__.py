"""DataFrame -> DataFrame operators over facts, reconciled quarters and documents."""
