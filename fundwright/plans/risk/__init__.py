"""Risk queries based on returns between observed prices."""
