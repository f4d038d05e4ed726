"""Tables maintained incrementally from streams. No watermarks are used, because late records must never be dropped."""
