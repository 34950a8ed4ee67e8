"""Sample marketplace data small enough to verify reports by hand. Order o99 and product px are dangling references."""

from tests.builders import order, product, order_item

SHOP_TABLES = {
    "shop_orders": [
        order("o1", "2017-01-01 10:00"),
        order("o2", "2017-01-02 09:00"),
        order("o3", "2017-01-02 18:00"),
        order("o4", "2017-01-31 12:00"),
        order("o5", "2017-02-01 12:00"),
        order("o6", "2017-11-06 08:00"),
        order("o7", "2017-11-21 08:00"),
        order("o8", "2017-11-07 08:00", "canceled"),
        order("o9", "2016-12-31 23:59:59"),
        order("o10", "2018-01-01 00:00"),
    ],
    "order_items": [
        order_item("o1", 1, "pa", "s1", 10),
        order_item("o2", 1, "pa", "s1", 10),
        order_item("o2", 2, "pa", "s1", 10),
        order_item("o3", 1, "pb", "s1", 5),
        order_item("o3", 2, "pc", "s2", 7),
        order_item("o4", 1, "pc", "s2", 7),
        order_item("o5", 1, "pb", "s2", 5),
        order_item("o6", 1, "pa", "s1", 10),
        order_item("o6", 2, "pa", "s1", 10),
        order_item("o6", 3, "pa", "s1", 10),
        order_item("o6", 4, "pn", "s2", 1),
        order_item("o6", 5, "pn", "s2", 1),
        order_item("o7", 1, "pa", "s1", 15),
        order_item("o7", 2, "pb", "s1", 5),
        order_item("o7", 3, "pb", "s1", 5),
        order_item("o7", 4, "pc", "s1", 900),
        order_item("o7", 5, "px", "s1", 1),
        order_item("o8", 1, "pc", "s3", 7),
        order_item("o9", 1, "pa", "s1", 10),
        order_item("o10", 1, "pa", "s1", 10),
        order_item("o99", 1, "pa", "s1", 10),
    ],
    "products": [
        product("pa", "a"),
        product("pb", "b"),
        product("pc", "c"),
        product("pn", None),
    ],
}
