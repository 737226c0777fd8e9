"""PII detection and redaction using regex patterns and a character-level tagger trained by this package."""
