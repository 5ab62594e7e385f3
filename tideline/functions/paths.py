"""Expressions for file paths, repository names and URLs. Names are compared verbatim, without normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.columns import ColumnOrName, as_column
from tideline.functions.text import ascii_lower


def join_path(directory: ColumnOrName, name: ColumnOrName) -> Column:
    return F.concat(directory, F.lit("/"), name)


def base_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def extension(path: ColumnOrName) -> Column:
    """Return the lowercase suffix after the file name's last dot, or an empty string if it has no dot."""
    name = base_name(path)
    return F.when(
        name.contains("."), ascii_lower(F.substring_index(name, ".", -1))
    ).otherwise("")


def segment_count(path: ColumnOrName) -> Column:
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"))) + 1


def leading_segments(path: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the first `count` segments (a/b for a/b/c and 2; empty for 0), or the whole path if it has fewer."""
    return F.call_function(
        "substring_index", as_column(path), F.lit("/"), as_column(count)
    )


def parent_path(path: ColumnOrName) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return leading_segments(path, segment_count(path) - 1)


def url_host(url: ColumnOrName) -> Column:
    """Extract the text between the first :// and the next slash. Return null if there is no ://."""
    return F.when(
        as_column(url).contains("://"), F.regexp_extract(url, "://([^/]*)", 1)
    )


def repo_owner(repo: ColumnOrName) -> Column:
    return F.substring_index(repo, "/", 1)


def fork_repo_name(repo: ColumnOrName, owner: ColumnOrName) -> Column:
    """Replace the owner in a repository name. Return null if `repo` has no owner prefix."""
    slash_pos = F.instr(repo, "/")
    return F.when(slash_pos > 0, F.concat(owner, F.substr(repo, slash_pos)))


def full_ref(branch: ColumnOrName) -> Column:
    return F.concat(F.lit("refs/heads/"), branch)
