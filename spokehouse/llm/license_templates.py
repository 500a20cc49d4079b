"""Text templates matched by the license scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text to match and the label assigned to its matches. A ``verbatim`` template must match word for word."""

    label: str
    text: str
    verbatim: bool = True


# Names of the four most common license families.
BASE_PHRASES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Names of additional licenses and usage restrictions.
EXTENDED_PHRASES = (
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation"
)

# Opening words of the standard license notices. Fuzzy-matched, since copies are often rewrapped, filled in or mistyped.
_NOTICE_TEXTS = {
    "agpl": _GNU_NOTICE.format("Affero "),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"
    ),
    "gpl": _GNU_NOTICE.format(""),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "lgpl": _GNU_NOTICE.format("Lesser "),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software"
    ),
}
NOTICES = tuple(
    LicenseTemplate(label, text, verbatim=False)
    for label, text in _NOTICE_TEXTS.items()
)

TEMPLATES = BASE_PHRASES + EXTENDED_PHRASES + NOTICES
