"""Tests for the corpus operators. All texts, names, insults and addresses in these tests are synthetic."""
