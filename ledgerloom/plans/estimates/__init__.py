"""Approximate daily metrics from mergeable, bounded-size sketches, where exact results need a full sort or shuffle."""
