"""Column expressions of the profile-photo run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campuslens.functions.columns import col_or_name

# Text in an avatar URL that marks a placeholder picture rather than a real
# photo, in the order they are reported: the default silhouette, the small
# default avatar, and any picture served from a beta host.
PLACEHOLDER_MARKERS = ("dotted_pic.png", "avatar-50.png", ".beta.")

# Media types that may be uploaded as a profile picture.
ALLOWED_MEDIA_TYPES = ("image/jpeg", "image/png", "image/gif")

# Media type by lower-case file extension.
MEDIA_TYPES = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "jpe": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
    "tif": "image/tiff",
    "tiff": "image/tiff",
    "heic": "image/heic",
    "txt": "text/plain",
}

PHOTO_EXTENSION = ".jpg"
UPLOAD_FOLDER = "profile pictures"
DEFAULT_BASE_URL = "https://photos.example.edu/idphotos/"


def placeholder_marker(url: Column | str = "avatar_url",
                       markers: tuple[str, ...] = PLACEHOLDER_MARKERS) -> Column:
    """'none' for a null URL, else the first marker the URL contains, else null."""
    c = col_or_name(url)
    out = F.when(c.isNull(), F.lit("none"))
    for m in markers:
        out = out.when(c.contains(m), F.lit(m))
    return out


def has_real_avatar(url: Column | str = "avatar_url",
                    markers: tuple[str, ...] = PLACEHOLDER_MARKERS) -> Column:
    """True when the URL is set and contains none of the markers."""
    return placeholder_marker(url, markers).isNull()


def image_name(sis_id: Column | str, extension: str = PHOTO_EXTENSION) -> Column:
    """Photo file name: the SIS id followed by the extension; null for a null id."""
    return F.concat(col_or_name(sis_id), F.lit(extension))


def image_url(name: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    return F.concat(F.lit(base_url), name)


def as_user_ref(sis_id: Column | str) -> Column:
    """The user reference an upload acts as: ``sis_user_id:<id>``."""
    return F.concat(F.lit("sis_user_id:"), col_or_name(sis_id))


def file_extension(name: Column | str) -> Column:
    """Lower-cased text after the last '.', null without a '.' or with nothing after it."""
    c = col_or_name(name)
    ext = F.lower(F.substring_index(c, ".", -1))
    return F.when((F.instr(c, ".") > 0) & (ext != ""), ext)


def media_type(name: Column | str) -> Column:
    """Media type from the file extension, null when unknown."""
    lookup = F.create_map(*[F.lit(x) for kv in MEDIA_TYPES.items() for x in kv])
    return F.try_element_at(lookup, file_extension(name))


def is_allowed_media(mtype: Column) -> Column:
    """True exactly for the uploadable types; false for unknown ones."""
    return F.coalesce(mtype.isin(*ALLOWED_MEDIA_TYPES), F.lit(False))
