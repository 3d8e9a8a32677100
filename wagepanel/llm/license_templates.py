"""Text templates matched by the license scan."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its label. Matching ignores case and punctuation.

    A ``phrase`` must match word for word. A longer notice also matches with some words
    substituted, inserted or deleted.
    """

    label: str
    wording: str
    phrase: bool = True


# Generic phrases that indicate a rights claim, regardless of the exact license terms.
BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Common names of public licenses.
LICENSE_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("bsd", "BSD License"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

# Opening sentences of the standard notices that these licenses ask authors to include.
LICENSE_NOTICES = tuple(
    Template(label, wording, phrase=False)
    for label, wording in {
        "apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not'
        " use this file except in compliance with the License. You may obtain a copy of the"
        " License at",
        "bsd": "Redistribution and use in source and binary forms, with or without modification,"
        " are permitted provided that the following conditions are met",
        "gpl": "This program is free software: you can redistribute it and/or modify it under the"
        " terms of the GNU General Public License as published by the Free Software Foundation",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose"
        " with or without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of"
        ' this software and associated documentation files (the "Software"), to deal in the'
        " Software without restriction",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v."
        " 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
        "unlicense": "This is free and unencumbered software released into the public domain."
        " Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    }.items()
)

TEMPLATES = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
