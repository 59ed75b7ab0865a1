"""The datasets that every tenant receives, and the business rules they share."""
