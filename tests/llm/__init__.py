"""Tests for the corpus operators. All texts, questions and chat turns are synthetic."""
