"""Entry points for scheduled jobs. Jobs take paths and share state only through files."""
