"""Digests of the published texts of the long licences that are recognised by default."""

from __future__ import annotations

from collections.abc import Iterator

# Columns: SPDX identifier, category, and the ``digest_license_texts`` output (prefix, length and SHA-256) for the text
# in Debian's common-licenses. A second row for a licence is the same text without the appendix that follows its terms.
_PUBLISHED_DIGESTS = """
Apache-2.0        permissive    apachelice  8279 9933ef71419e3300b420750a0db0df3e039a8a615a311b1c6ae6fa93ea8583e3
Apache-2.0        permissive    apachelice  7434 e0ff3ddab972fb7fdc1744bf9521f9268c9632e79150fa74c2c43b108f8722b5
Artistic-1.0-Perl copyleft      theartisti  4842 b957a9eaec1e1099a1bd5608d0feda9339117271a9fc102abbc97540c1e790e7
CC0-1.0           public_domain creativeco  5606 b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a
GFDL-1.2          copyleft      gnufreedoc 16254 841188def15254dcceb507df71aa750caca0246b7183d42ed795069211ae4000
GFDL-1.3          copyleft      gnufreedoc 18271 bcea486508fbf96b3b475e252765c55517c226acf19898785425506be6025ad5
GPL-1.0           copyleft      gnugeneral  9686 ea017abaec7b9477f674baad169c664fab7fd2acbd371ea8fa97acc9dea0ca81
GPL-1.0           copyleft      gnugeneral  7764 baf53e1636a78dd34d07571d88f35aeab1e17008db28a7d6fde60313fdb5670c
GPL-2.0           copyleft      gnugeneral 14130 d2be94ba95883abd38fe7eea1febdcb57d57a5cdc2778990d8a4f55d52366ac8
GPL-2.0           copyleft      gnugeneral 11969 1de42fc9a1ccf19184cadcf8384afc6358f00854697abbfec5a29a8860e5d7a1
GPL-3.0           copyleft      gnugeneral 27709 9e9e5510eaee48b97e61778eb314cab34e602482df3e76432cc2f069b3710e81
GPL-3.0           copyleft      gnugeneral 25716 3c224e5488a88af697271216b752d42d3b6c58e21f3ffbc0f3189ddb7e9779ba
LGPL-2.0          copyleft      gnulibrary 19919 02899523f8e5a61e7460ae885732cdf00d853d0a5cd3092bde353cac9e8f4956
LGPL-2.0          copyleft      gnulibrary 18403 1bcfb9f5427f7925248939ce5df4b81f7bdc96a2cb2188b6bc14a72953191bb1
LGPL-2.1          copyleft      gnulesserg 20805 efe88b12c5491bfde66927c6b595fb34173ac9713fa8e2a4f8537d46f5d24629
LGPL-2.1          copyleft      gnulesserg 19291 0c853e8534174c4ae5dd14d667669e789676f8270c8b068b6c9c7e488b55c37e
LGPL-3.0          copyleft      gnulesserg  5865 b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59
MPL-1.1           copyleft      mozillapub 18673 aeca3b8a75ffa582900f387f98e4010bc42579c7a8f1701629e6d111dc07c93f
MPL-2.0           copyleft      mozillapub 11910 38bce8eda0760db1fee86f8a8e4e2ee4320d1a1f9a228eaf1934c8cc399b2995
"""


def iter_published_digests() -> Iterator[tuple[str, str, bool, str, int, str]]:
    """Yield ``(license_id, category, is_notice, prefix, n_chars, digest)`` for each built-in licence text."""
    for license_id, category, prefix, n_chars, digest in map(
        str.split, _PUBLISHED_DIGESTS.strip().splitlines()
    ):
        yield license_id, category, False, prefix, int(n_chars), digest
