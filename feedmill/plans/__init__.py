"""Reusable DataFrame plans that keep ordered and keyed operations parallel under heavy key skew."""
