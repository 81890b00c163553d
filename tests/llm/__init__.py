"""Tests for the LLM corpus preprocessing operators."""
