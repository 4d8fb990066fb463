"""Lazy DataFrame -> DataFrame operators over the cleaned chat tables."""
