"""Incremental tables that handle new, late-arriving and corrected rows without a full rebuild."""
