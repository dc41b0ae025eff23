"""User access review: find entitlements that violate a control and identify who should act."""
