"""Detect licence files in a directory tree by file name."""

from tallymill.functions.expressions import quoted

_STEM = "(?:(?:UN)?LICEN[CS]E|COPYING)"
_DOCUMENT_EXTENSIONS = "adoc htm html markdown md rst rtf text txt".split()
# Prefixes and suffixes that projects add to the stem to identify the licence family.
_FAMILIES = (
    "agpl apache artistic bsd cc eupl gpl isc lesser lgpl lib mit mpl ofl zlib".split()
)
# Source and data files are excluded, since they may be named after the licences they process.
_CODE_EXTENSIONS = """bat c cc cmake cpp cs css csv go h hpp java js json jsx kt lua m php pl ps1 py r rb rs scala sh
    sql svg swift toml ts tsx vue xml yaml yml""".split()

_VERSION = r"(?:[-_.]?v?[0-9]++(?:\.[0-9]++)?)?"
_FAMILY = f"(?:{'|'.join(_FAMILIES)}){_VERSION}"
_STANDARD_NAME = rf"(?i:(?:{_FAMILY}[-_.])?{_STEM}{_VERSION}(?:[-_.]{_FAMILY})?(?:\.(?:{'|'.join(_DOCUMENT_EXTENSIONS)}))?)"
_UPPERCASE_NAME = f"(?:.+[-_.])?{_STEM}{_VERSION}(?:[-_.].+)?"
_LICENCE_FILE_NAME = quoted(
    rf"^(?!.*\.(?i:{'|'.join(_CODE_EXTENSIONS)})$)(?:{_STANDARD_NAME}|{_UPPERCASE_NAME})$"
)

# The LGPL amends the GPL, so its file ships alongside a longer COPYING, which must not take precedence.
_LESSER_SUFFIX = quoted(r"(?i)\.(lesser|lib)(\.\w+)?$")


def is_licence_file(path: str) -> str:
    """Return a SQL predicate that checks whether the file at `path` is named LICENSE, LICENCE, UNLICENSE or COPYING.

    The name is matched case-insensitively and may include a version, a licence family and a document
    extension: `COPYING3`, `mit-license.txt`. An uppercase stem allows any prefix and suffix, such as
    `LICENSE-DATA`. Names with a source code extension, such as `license_checker.py`, never match.
    """
    return f"(substring_index({path}, '/', -1) RLIKE {_LICENCE_FILE_NAME})"


def takes_precedence_in_directory(path: str) -> str:
    """Return a SQL predicate that checks whether the licence file at `path` takes precedence in its directory."""
    return f"({path} RLIKE {_LESSER_SUFFIX})"
