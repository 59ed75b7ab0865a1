"""Party identity resolution: account hierarchies, duplicate detection and golden records."""
