"""Operators for preparing training text: scanning, cleaning, linking, mixing and encoding documents."""
