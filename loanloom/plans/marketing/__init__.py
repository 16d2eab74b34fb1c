"""Customer acquisition channels: direct mail and purchased leads."""
