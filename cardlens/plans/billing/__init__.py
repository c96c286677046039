"""Monthly bills and statements for all cards, and related billing checks."""
