"""Tests of postpulse."""
