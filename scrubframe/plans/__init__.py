"""Cleaning plans: suggest an ordered list of steps, apply it, audit it."""
