"""Session, navigation path and user reports across all sessions."""
