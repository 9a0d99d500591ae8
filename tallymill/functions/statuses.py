"""Validation check statuses. Errors block a load; warnings do not."""

# Status values expected by consumers of the validation report.
OK = "OK"
WARNING = "WAARSCHUWING"
ERROR = "FOUT"


def derive_status(error: str = "false", warning: str = "false") -> str:
    """Return the status for the given conditions. Errors take precedence over warnings."""
    return f"CASE WHEN {error} THEN '{ERROR}' WHEN {warning} THEN '{WARNING}' ELSE '{OK}' END"
