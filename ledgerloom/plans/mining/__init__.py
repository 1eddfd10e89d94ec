"""Mining concentration metrics computed from stored blocks."""
