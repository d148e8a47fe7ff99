"""Templates for license scanning: common license names and their standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies the license `label`. An `exact` template must match word for word."""

    label: str
    text: str
    exact: bool = False


LICENSE_NAMES = (
    Template("mit", "MIT License", exact=True),
    Template("apache", "Apache License", exact=True),
    Template("gpl", "General Public License", exact=True),
    Template("lgpl", "Lesser General Public License", exact=True),
    Template("agpl", "Affero General Public License", exact=True),
    Template("mpl", "Mozilla Public License", exact=True),
    Template("bsd", "BSD License", exact=True),
    Template("cc-by", "Creative Commons Attribution", exact=True),
    Template("cc-by", "CC BY 4.0", exact=True),
    Template("cc-by-sa", "CC BY-SA", exact=True),
    Template("cc-by-nc", "CC BY-NC", exact=True),
    Template("cc-by-nd", "CC BY-ND", exact=True),
    Template("cc0", "CC0 1.0", exact=True),
    Template("proprietary", "All rights reserved", exact=True),
)

# The opening sentences of each license's published notice.
LICENSE_NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If "
        "a copy of the MPL was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free "
        "to copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
