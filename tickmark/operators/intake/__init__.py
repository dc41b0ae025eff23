"""Data intake: validate, land and profile exports before they are used in an audit."""
