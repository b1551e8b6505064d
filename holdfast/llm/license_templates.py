"""Phrase, title and notice templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text to search for and its matching thresholds.

    ``max_shift`` is the maximum number of words inserted or deleted at a single position.
    """

    label: str
    text: str
    is_phrase: bool
    min_coverage: float
    max_shift: int


def phrase_template(label: str, text: str) -> Template:
    """Create an exact-match template for a key phrase that suggests a licence."""
    return Template(label, text, True, 1.0, 0)


def title_template(label: str, text: str) -> Template:
    """Create an exact-match template for a licence name."""
    return Template(label, text, False, 1.0, 0)


def notice_template(label: str, text: str) -> Template:
    """Create a fuzzy-match template for a standard notice, allowing small edits or added names."""
    return Template(label, text, False, 0.8, 8)


# Public names of common licences, and the opening words of their standard notices.
TEMPLATES = (
    phrase_template("cc-by", "cc by"),
    phrase_template("gpl", "general public license"),
    phrase_template("reserved", "all rights reserved"),
    title_template("agpl", "Affero General Public License"),
    title_template("apache-2.0", "Apache License, Version 2.0"),
    title_template("apache-2.0", "Apache License 2.0"),
    title_template("bsd", "BSD 2-Clause"),
    title_template("bsd", "BSD 3-Clause"),
    title_template("cc-by", "Creative Commons Attribution"),
    title_template("cc-by-nc", "CC BY-NC"),
    title_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    title_template("cc-by-nd", "CC BY-ND"),
    title_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    title_template("cc-by-sa", "CC BY-SA"),
    title_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    title_template("cc0", "CC0 1.0"),
    title_template("gpl-2.0", "General Public License, version 2"),
    title_template("gpl-3.0", "General Public License, version 3"),
    title_template("lgpl", "Lesser General Public License"),
    title_template("mit", "MIT License"),
    title_template("mpl", "Mozilla Public License"),
    notice_template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    notice_template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    notice_template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    notice_template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    notice_template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    notice_template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)
