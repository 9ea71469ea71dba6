from isotherm.cli import main

main()
