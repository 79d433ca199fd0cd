"""Writers: dated snapshots and CSV report files."""
