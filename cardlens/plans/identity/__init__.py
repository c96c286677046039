"""Identity resolution: linked accounts and duplicate customer enrollments."""
