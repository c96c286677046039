"""Statistical models of loan approval and card usage."""
