"""Models trained on the check history."""
