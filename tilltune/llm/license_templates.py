"""Text templates for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text and the key phrases that must match exactly. With no key phrases, the full text must match."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the most common licenses.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("mit", "MIT License"),
)

# Standard notices and opening sentences of public licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("General Public License, version 2",),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("General Public License, version 3",),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
            f" by the Free Software Foundation, either version {version} of the License, or (at your option) any"
            " later version",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal", ("CC0 1.0",)),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)
