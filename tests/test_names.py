"""Check that no function references an undefined global name, even on otherwise untested paths."""

import builtins
import dis
import importlib
import inspect
import pkgutil

import chandlery


def iter_global_names(code):
    yield from (
        instr.argval
        for instr in dis.get_instructions(code)
        if instr.opname == "LOAD_GLOBAL"
    )
    for nested_code in filter(inspect.iscode, code.co_consts):
        yield from iter_global_names(nested_code)


def test_every_global_name_is_defined():
    undefined = []
    for module_info in pkgutil.walk_packages(chandlery.__path__, "chandlery."):
        module = importlib.import_module(module_info.name)
        used_names = set(
            iter_global_names(module.__loader__.get_code(module_info.name))
        )
        undefined += [
            f"{module_info.name}.{name}"
            for name in used_names - {*vars(module), *vars(builtins)}
        ]

    assert undefined == []
