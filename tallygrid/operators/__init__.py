"""Batch operators: the status report and the analyses built on its grid."""
