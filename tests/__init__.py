"""Test suite for viewledger."""
