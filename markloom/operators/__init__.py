"""Generic, skew-resistant DataFrame operators with no course-specific logic."""
