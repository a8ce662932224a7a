"""Standard notice templates for public licenses."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice template.

    Notices in a ``family`` differ by only a few words, so only the best match at a position counts.
    """

    label: str
    family: str
    text: str


# License names, matched as consecutive words anywhere in a text.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_WORDINGS = (
    "under the {name}, version {version}",
    "you can redistribute it and/or modify it under the terms of the {name} as published by the "
    "Free Software Foundation, either version {version} of the License",
)
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
_OTHER_WORDINGS = {
    "all-rights-reserved": ("All rights reserved",),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (_BSD_GRANT, "under the BSD License"),
    "cc0-1.0": ("CC0 1.0 Universal",),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mit": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software",
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}

NOTICES = (
    *(
        Notice(label, "gnu", template.format(name=name, version=version))
        for label, (name, version) in _GNU_LICENSES.items()
        for template in _GNU_WORDINGS
    ),
    *(
        Notice(f"cc-{terms}-4.0", "creative-commons", text)
        for terms, name in _CREATIVE_COMMONS.items()
        for text in (f"CC {terms} 4.0", f"Creative Commons {name} 4.0")
    ),
    *(
        Notice(label, label, text)
        for label, texts in _OTHER_WORDINGS.items()
        for text in texts
    ),
)
