"""Change management: control checks on tickets and sampling for manual testing."""
